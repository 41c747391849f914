-- The latest snapshot of each repository.
SELECT * FROM repo_snapshots
QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY fetched_at DESC, snapshot_id DESC) = 1
