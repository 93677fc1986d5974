"""Sky geometry as column expressions: unit vectors, chords, separations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCSEC_RAD = math.pi / (180.0 * 3600.0)


def chord_for_arcsec(radius_arcsec: float) -> float:
    """Straight-line distance between two unit vectors ``radius`` apart."""
    return 2.0 * math.sin(radius_arcsec * ARCSEC_RAD / 2.0)


def unit_vector(ra_deg, dec_deg) -> tuple[Column, Column, Column]:
    ra = F.radians(_col(ra_deg).cast("double"))
    dec = F.radians(_col(dec_deg).cast("double"))
    return F.cos(dec) * F.cos(ra), F.cos(dec) * F.sin(ra), F.sin(dec)


def moved_vector(ra_deg, dec_deg, east_arcsec, north_arcsec) -> tuple[Column, Column, Column]:
    """The unit vector reached from a position along the great circle that starts in a direction.

    The way east and north is the true angle on the sky.  At a pole, directions are those of
    the meridian that ``ra_deg`` names.
    """
    x, y, z = unit_vector(ra_deg, dec_deg)
    ra, dec = (F.radians(_col(c).cast("double")) for c in (ra_deg, dec_deg))
    east, north = _col(east_arcsec) * ARCSEC_RAD, _col(north_arcsec) * ARCSEC_RAD
    way = F.sqrt(east * east + north * north)
    # sin(way) / way, which tends to 1 for stars that stay where they are.
    part = F.when(way > 0, F.sin(way) / way).otherwise(1.0)
    along = (-F.sin(ra) * east - F.sin(dec) * F.cos(ra) * north,
             F.cos(ra) * east - F.sin(dec) * F.sin(ra) * north,
             F.cos(dec) * north)
    return tuple(here * F.cos(way) + there * part for here, there in zip((x, y, z), along))


def valid_position(ra_deg, dec_deg) -> Column:
    """Non-NULL, finite and on the sphere."""
    ra = _col(ra_deg).cast("double")
    dec = _col(dec_deg).cast("double")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return finite(ra) & finite(dec) & (dec >= -90.0) & (dec <= 90.0)


def chord2(ax, ay, az, bx, by, bz) -> Column:
    dx, dy, dz = _col(ax) - _col(bx), _col(ay) - _col(by), _col(az) - _col(bz)
    return dx * dx + dy * dy + dz * dz


def chord2_to_arcsec(c2) -> Column:
    """Great-circle angle from a squared chord; exact for tiny angles,
    where ``acos`` of a dot product loses precision."""
    return 2.0 * F.asin(F.least(F.sqrt(_col(c2)) / 2.0, F.lit(1.0))) / ARCSEC_RAD


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Hours, minutes and seconds of time, then the sign, degrees, arcminutes and arcseconds.
_NAMED_POSITION = (r"^[Jj]([0-9]{2})([0-9]{2})([0-9]{2}\.[0-9]{2})"
                   r"([+-])([0-9]{2})([0-9]{2})([0-9]{2}\.[0-9])$")


def named_position(name: Column) -> tuple[Column, Column]:
    """Right ascension and declination in degrees that a source name spells out.

    Names look like J053011.22-052233.4.  Both are NULL for other names and
    for parts out of range.
    """
    part = lambda i: F.regexp_extract(name, _NAMED_POSITION, i).try_cast("double")
    hours, minutes, seconds, degrees, arcmin, arcsec = map(part, (1, 2, 3, 5, 6, 7))
    ra = 15 * (hours + minutes / 60 + seconds / 3600)
    dec = degrees + arcmin / 60 + arcsec / 3600
    valid = (hours < 24) & (minutes < 60) & (seconds < 60) & (arcmin < 60) & (arcsec < 60) & (dec <= 90)
    south = F.regexp_extract(name, _NAMED_POSITION, 4) == "-"
    return F.when(valid, ra), F.when(valid, F.when(south, -dec).otherwise(dec))
