"""Column expressions shared by readers, writers and operators (field checks, text rendering)."""
