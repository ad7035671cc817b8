-- Manifest of the parameter documents: hash, size and whether the content is new for the model.
SELECT version_date AS as_of, model, file_name, sha256(content) AS sha256, CAST(strlen(content) AS BIGINT) AS size,
       version_date = min(version_date) OVER (PARTITION BY model, sha256(content)) AS is_new
FROM param_docs
