"""Readers for the commit, location, log and text inputs."""
