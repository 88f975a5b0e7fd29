"""The CRM warehouse: rules, loads, star schema, mart, reports and load runs."""
