"""The semantic model: named measures and fields over the star schema, and the queries that combine them."""
