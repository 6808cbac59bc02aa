"""Structured Streaming jobs that consume detail responses from the landing directory.

Each job processes the data that arrived since its last run with the same work directory, then
stops. With ``every`` set to a trigger interval such as '1 minute', it keeps running instead.
Responses may arrive days late and must still be processed, so no job drops rows with a watermark.
"""
