"""Table maintenance: change data capture, backfills, compaction, erasure and data sharing."""
