"""Music streaming: listening KPIs and track rankings from hourly files of play events."""
