"""Incremental processing of exchange files as they land in an inbox folder."""
