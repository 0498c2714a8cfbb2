"""Business reports on the fleet, its clients and its life cycle."""
