"""The named jobs, each a function returning a lazy DataFrame."""
