"""Warehouse jobs that load staging tables and build downstream tables from them."""
