"""Readers, loaders, the metric registry and stored histories."""
