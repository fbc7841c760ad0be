"""Star schema table definitions, storage, loads and views."""
