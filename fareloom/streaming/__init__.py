"""Live tables, updated by Structured Streaming as raw files arrive.

Late data is never dropped, so there are no watermarks. Each live table converges to its batch equivalent,
regardless of micro-batch boundaries or file arrival order.
"""
