"""Analysis of billing group membership and actual billing activity."""
