"""Structured Streaming jobs that incrementally maintain the tables a batch run would produce.

No job uses a watermark: duplicate orders, returns and purchases are handled however late they
arrive, so state never expires. Use the RocksDB state store, as `build_session` does.
"""
