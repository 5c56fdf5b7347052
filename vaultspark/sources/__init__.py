"""Readers and writers: landed feeds, warehouse tables, CSV, JDBC and file layout jobs."""
