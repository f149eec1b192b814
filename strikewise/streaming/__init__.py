"""Structured Streaming jobs that update tables as quotes, prices and requests arrive.

Quotes can arrive weeks late and prices years after their legs, so no watermark could safely evict
state. The streaming queries are therefore stateless: each job keeps its state in the table it
maintains, and each batch appends only its changes.

Each job is a class with an idempotent `process` method that handles one micro-batch. The
`stream_*` functions run a job by replaying a stored input table in arrival order.
"""
