"""Geographic column expressions for regions and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.values import ColumnOrName, as_column

# Brazil's five macro-regions and their state codes.
STATES_BY_REGION = {
    "Norte": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MT", "MS"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}

# The order in which reports list the regions.
REPORT_REGIONS = ("Sudeste", "Nordeste", "Sul", "Centro-Oeste", "Norte")

EARTH_RADIUS_KM = 6371.0


def region_of(state: ColumnOrName) -> Column:
    """Return the macro-region for a state code, or null if there is no exact match."""
    state = as_column(state)
    return F.coalesce(
        *(
            F.when(state.isin(*states), region)
            for region, states in STATES_BY_REGION.items()
        )
    )


def haversine_km(
    from_lat: ColumnOrName,
    from_lng: ColumnOrName,
    to_lat: ColumnOrName,
    to_lng: ColumnOrName,
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    lat1, lng1, lat2, lng2 = map(F.radians, (from_lat, from_lng, to_lat, to_lng))
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lng2 - lng1) / 2) ** 2
    )
    # For antipodal points, floating-point error can push the sine just past 1, where asin is undefined.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)
