"""Jobs over a folder of landed tables: each takes (spark, tables_dir) and
returns a DataFrame, composing the operators declaratively so that Catalyst
prunes columns, pushes filters into the scans and plans the shuffles."""
