SELECT upper(schema_name) || '.' || upper(object_name) AS key FROM cleanup_allowlist
