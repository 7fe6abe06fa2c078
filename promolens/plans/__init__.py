"""The data model: staging, the star schema and the conversion mart, as lazy DataFrames."""
