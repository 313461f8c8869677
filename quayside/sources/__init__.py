"""Readers and writers for landed files, workbooks, CSV exports, stored tables and views."""
