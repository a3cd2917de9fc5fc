"""Streaming jobs that process input tables incrementally as files arrive.

Each call processes the data that has arrived since the last call with the same ``output_dir``, then
stops and returns the full output. Results do not depend on arrival order, batch boundaries or
restarts. Rows may arrive months late, so no job sets a watermark; state is stored in RocksDB.
"""
