"""Structured Streaming jobs that incrementally update lake tables.

Each job takes a lake and a streaming DataFrame and returns the started query. Results do not depend on micro-batch
boundaries, and late data is never dropped. Each micro-batch appends only its own rows, which are merged on read.
Extra keyword arguments are passed to ``DataStreamWriter.trigger``, for example ``availableNow=True``
or ``processingTime="5 minutes"``.
"""
