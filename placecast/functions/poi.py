"""The point-of-interest rule: which tagged map objects count as named places.

An object is a place when it has a ``name`` tag (the empty name counts) and
either its ``amenity`` value is in AMENITY_VALUES, its ``leisure`` value is in
LEISURE_VALUES, or it has a ``shop`` tag with any value.  Matching is exact and
case-sensitive, so ``Cafe`` and ``cafe;bar`` do not pass while ``shop=no`` does.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .tags import tag

# amenity values that make a named object a place of interest.
AMENITY_VALUES = (
    "arts_centre", "bar", "biergarten", "cafe", "casino", "cinema", "community_centre",
    "conference_centre", "events_venue", "fast_food", "food_court", "gym", "ice_cream",
    "internet_cafe", "pharmacy", "planetarium", "pub", "restaurant", "studio",
)

# leisure values that make a named object a place of interest.
LEISURE_VALUES = (
    "adult_gaming_centre", "amusement_arcade", "beach_resort", "bowling_alley",
    "disc_golf_course", "dog_park", "escape_game", "fitness_centre", "golf_course",
    "hackerspace", "ice_rink", "miniature_golf", "resort", "sports_centre", "sports_hall",
    "swimming_area", "swimming_pool", "water_park",
)


def is_listed_amenity(tags="tags") -> Column:
    return F.coalesce(tag(tags, "amenity").isin(*AMENITY_VALUES), F.lit(False))


def is_listed_leisure(tags="tags") -> Column:
    return F.coalesce(tag(tags, "leisure").isin(*LEISURE_VALUES), F.lit(False))


def is_poi(tags="tags") -> Column:
    """True when a decoded tag map describes a named place of interest; never null."""
    has_name = tag(tags, "name").isNotNull()
    has_shop = tag(tags, "shop").isNotNull()
    return has_name & (is_listed_amenity(tags) | is_listed_leisure(tags) | has_shop)


def category(tags="tags") -> Column:
    """Which part of the POI rule a place passes first: amenity, leisure, else shop."""
    return (
        F.when(is_listed_amenity(tags), F.lit("amenity"))
        .when(is_listed_leisure(tags), F.lit("leisure"))
        .otherwise(F.lit("shop"))
    )
