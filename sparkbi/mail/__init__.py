"""Attachment and recipient planning for report emails. This package does not send email."""
