"""Store maintenance: compact small files, sync replicas and reclaim storage."""
