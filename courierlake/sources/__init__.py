"""Readers of the fulfilment tables and document folders, and writers of job outputs."""
