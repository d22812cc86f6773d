"""Traffic, track and network analytics. Each exported function runs one analysis on a dataset."""

from skyledger.analytics.flights import (
    aircraft_utilisation,
    concurrent_flights,
    flight_summaries,
    operator_ranking,
    turnaround_times,
)
from skyledger.analytics.maps import live_map, simplify_routes
from skyledger.analytics.network import busiest_routes, hub_rank, legs_from_main_hub
from skyledger.analytics.places import discover_airfields, traffic_hotspots
from skyledger.analytics.proximity import close_encounters, nearest_live_aircraft
from skyledger.analytics.similarity import similar_routes
from skyledger.analytics.summaries import (
    approx_distinct_aircraft,
    approx_speed_quantiles,
    heavy_transponders,
)
from skyledger.analytics.tracks import (
    box_visits,
    callsign_history,
    circling_flights,
    climb_phases,
    playback_positions,
    resample_tracks,
)
from skyledger.analytics.traffic import (
    altitude_speed_profile,
    density_tiles,
    fastest_by_country,
    fleet_growth,
    traffic_rollup,
)

__all__ = [
    "aircraft_utilisation",
    "altitude_speed_profile",
    "approx_distinct_aircraft",
    "approx_speed_quantiles",
    "box_visits",
    "busiest_routes",
    "callsign_history",
    "circling_flights",
    "climb_phases",
    "close_encounters",
    "concurrent_flights",
    "density_tiles",
    "discover_airfields",
    "fastest_by_country",
    "fleet_growth",
    "flight_summaries",
    "heavy_transponders",
    "hub_rank",
    "legs_from_main_hub",
    "live_map",
    "nearest_live_aircraft",
    "operator_ranking",
    "playback_positions",
    "resample_tracks",
    "similar_routes",
    "simplify_routes",
    "traffic_hotspots",
    "traffic_rollup",
    "turnaround_times",
]
