"""Jobs that prepare the charts, slides, briefing, digest and dashboard."""
