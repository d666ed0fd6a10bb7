"""DataFrame-to-DataFrame plans of the warehouse layers and the reports built on them."""
