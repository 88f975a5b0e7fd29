"""Generic warehouse operators: DataFrame in, DataFrame out, no CRM knowledge."""
