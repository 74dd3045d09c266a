"""Incremental staging and star maintenance over a stream of landed workbooks."""
