"""Trajectory analyses implemented as DataFrame transformations.

A ``points`` argument is the output of :func:`wayfold.operators.points.local_points`. A ``days``
argument is any table with one row per ``user_id`` and ``local_date`` and the columns that the
function documents, so a stored daily summary can be used instead of scanning the points.
"""
