"""Operators: lazy DataFrame functions over the betting tables."""
