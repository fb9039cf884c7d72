"""Taxi pipeline that matches start and end events into trips and builds daily fare reports."""
