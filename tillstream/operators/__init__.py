"""DataFrame operators of the warehouse layers: logs, dimensions, facts,
windowed metrics, ordered state and user profiles."""
