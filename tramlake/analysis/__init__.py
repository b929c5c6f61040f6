"""Delay causes and propagation along runs, between trams and routes, and after malfunctions."""
