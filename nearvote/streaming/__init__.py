"""Structured Streaming jobs whose results do not depend on arrival order, batch sizes or restarts.

Late and duplicate rows are counted exactly once however late they arrive, so no watermark applies and
Spark's state store could never evict state. The jobs keep their state in Parquet tables instead, and
read back only the part that a micro-batch can affect.
"""
