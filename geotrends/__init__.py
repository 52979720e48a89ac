"""geotrends: Spark analytics over daily metrics reported by place.

The library turns raw feeds of case, death and vaccination counts (by
country and province, by local area, by continent and for the world) into
clean tables, headline figures, per-capita rate maps, trends, leaderboards,
map frames and GeoJSON layers.  Every job is a DataFrame plan built from
Spark's own functions, so it runs unchanged from a laptop to a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
