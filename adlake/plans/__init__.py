"""Jobs and reports over whole tables: each function takes a session and the folder of input tables."""
