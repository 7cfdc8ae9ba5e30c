"""Lazy DataFrame -> DataFrame operators; every tenant is processed in one plan."""
