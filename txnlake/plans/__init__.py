"""End-to-end jobs composed from the operators, each one lazy plan over whole tables."""
