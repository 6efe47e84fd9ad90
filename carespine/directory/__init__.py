"""Provider directory queries covering identity, specialty and practice location."""
