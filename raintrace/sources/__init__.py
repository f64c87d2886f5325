"""Readers: the landed tables, delivered ``;`` files, zip archives, GeoJSON features."""
