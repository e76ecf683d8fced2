"""The data model: tables, record types, payload schemas and status values."""
