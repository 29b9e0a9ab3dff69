"""Structured Streaming versions of the exports, deliveries and checks.

Rows may arrive arbitrarily late, so no stream uses a watermark. Each job processes the available files and
returns its output table. Rerunning with the same target resumes from the checkpoint. Set ``every`` to a
trigger interval such as ``"1 minute"`` to keep the job running instead.
"""
