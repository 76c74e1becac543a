"""Independent DuckDB reference SQL for the document-level queries, over the same tables."""

MODEL_COUNT = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM models)) AS n_models
FROM models"""

MODEL_SCAN = """
SELECT _id AS model_id, RootNode.KeyValue AS key_value,
       CAST(coalesce(len(RootNode.ChildNode), 0) AS INTEGER) AS n_components
FROM models"""

MODEL_DISTINCT = f"SELECT *, count(*) AS n_copies FROM ({MODEL_SCAN}) GROUP BY ALL"

MODEL_SQL_VIEW = """
SELECT key_value, count(*) AS n_models, CAST(sum(len(parts)) AS BIGINT) AS n_components,
       CAST(max(len(parts)) AS INTEGER) AS max_components,
       CAST(sum(len([part FOR part IN parts IF part.IsSet.set])) AS BIGINT) AS n_set
FROM (
    SELECT DISTINCT ON (_id) RootNode.KeyValue AS key_value,
           coalesce(RootNode.ChildNode, []) AS parts
    FROM models)
GROUP BY key_value"""
