"""Machine learning models. Each exported function trains a model and applies it to a dataset."""

from skyledger.models.altitudes import impute_altitude
from skyledger.models.anomalies import unusual_flights
from skyledger.models.durations import predict_flight_duration
from skyledger.models.forecast import forecast_traffic
from skyledger.models.positions import predict_next_position
from skyledger.models.states import cluster_flight_states

__all__ = [
    "cluster_flight_states",
    "forecast_traffic",
    "impute_altitude",
    "predict_flight_duration",
    "predict_next_position",
    "unusual_flights",
]
