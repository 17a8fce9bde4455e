"""Structured Streaming jobs that update the store incrementally as new data arrives.

State between micro-batches is kept in stored tables rather than in Spark's state store. Records
can arrive weeks late and must still be processed, so no watermark could bound that state. A state
store would also route all rows for a hot key to a single task.
"""
