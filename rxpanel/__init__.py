"""rxpanel"""
