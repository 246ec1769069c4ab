"""Column expressions: dates, epoch times, percent labels and JSON message codecs."""
