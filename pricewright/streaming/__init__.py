"""Structured Streaming jobs that consume the feeds and commit to a store after every micro-batch.

The ``start_*_stream`` functions start a query and return it. The ``stream_*`` functions process all
available data in a source directory and return the resulting table. Called again with the same
``root``, they resume from the checkpoint; with a trigger interval in ``every``, they keep running.

Events can arrive arbitrarily late, and redeliveries carry the original timestamps. No job therefore
uses a watermark, which would drop rows: results are independent of arrival order and batch
boundaries. History is stored in tables partitioned by week or by key, and each batch reads only
the partitions it affects.
"""
