"""Reports on the collected data, implemented as DataFrame transformations."""
