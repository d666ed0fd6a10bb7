"""starloom: a Spark-native sales warehouse.

Raw CRM and ERP extracts land as CSV lines, are parsed into typed bronze tables, cleaned into
silver tables and modelled into a gold star schema (two dimensions and a sales fact), from which
marts, data-quality reports and streaming monitors are derived.  Every step is a DataFrame
transformation that Catalyst plans and Spark executes; no table rows pass through Python.
"""

AS_OF_DEFAULT = "2025-01-01 00:00:00"
