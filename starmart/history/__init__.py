"""Incrementally loaded tables: fact histories, conformed dimensions and dimension versions."""
