"""Structured Streaming versions of the batch loads.

Late-arriving rows are never dropped, so there are no watermarks and state grows with the data.
"""
