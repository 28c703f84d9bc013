"""The Bronze, Silver and Gold layers, and the jobs that build and update them."""
