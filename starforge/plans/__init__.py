"""Table builders of the music star, the serving tables and the arrivals star, and reports over them."""
