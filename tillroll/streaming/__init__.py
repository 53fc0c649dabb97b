"""Structured Streaming jobs that keep warehouse tables current.

Their results depend on neither batch sizes nor restarts. No watermark is used, since a watermark drops late
rows according to how the stream happened to be batched; history that late rows need lies in the tables.
"""
