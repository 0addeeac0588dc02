"""The jobs, one module per business area. Every function takes and returns DataFrames
(plus plain parameters); sinks are separate functions so that transforms stay lazy."""
