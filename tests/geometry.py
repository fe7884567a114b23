"""Vector-based spherical geometry, used as an independent reference for the library's geo functions."""

import numpy as np

from tillhouse.functions.geo import EARTH_RADIUS_KM


def to_unit_vector(point):
    lat, lon = np.radians(point)
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def to_lat_lon(vector):
    x, y, z = vector / np.linalg.norm(vector)
    return float(np.degrees(np.arcsin(z))), float(np.degrees(np.arctan2(y, x)))


def distance_km(point_a, point_b):
    a = to_unit_vector(point_a)
    b = to_unit_vector(point_b)
    return float(np.arctan2(np.linalg.norm(np.cross(a, b)), a @ b)) * EARTH_RADIUS_KM
