"""Reports on championships, drivers, races, tyres and weather."""
