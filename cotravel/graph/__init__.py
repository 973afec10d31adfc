"""Convoy detection and analysis of the companion graph (nodes: cars, edges: reported pairs)."""
