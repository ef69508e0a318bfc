"""Graph analysis of suppliers linked by shared materials and products linked to their inputs."""
