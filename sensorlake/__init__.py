"""sensorlake: Spark jobs for air-quality sensor time series.

The library turns the replies of a sensor-network API (station listings,
station records and per-series sample replies) into a raw JSON layer, a
typed clean table, daily marts and warehouse tables, and offers reports and
models over the same data.  Every step is a DataFrame function; jobs in
``sensorlake.plans`` bind them to tables and storage locations.
"""

__version__ = "0.1.0"
