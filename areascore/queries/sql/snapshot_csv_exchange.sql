-- uses: base_snapshot_build
SELECT * FROM base_snapshot_build
